"""Sports audience analytics on Spark: from raw pages and exports to team-level data marts."""

__version__ = "0.1.0"
