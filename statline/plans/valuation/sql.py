"""DuckDB reference queries for the valuation jobs."""

from statline.functions.sql import whole

TEAM_VALUATION = """
SELECT chart_id, (n - 1)::INT AS line_no, league_id, edition, components[n][1] AS team,
       components[n][2] AS sport, components[n][3] AS market, components[n][4] AS stadium,
       components[n][5] AS brand, per_fan[n][2] AS rev_per_fan, totals[n][2] AS rev_total
FROM (SELECT *, unnest(generate_series(2, len(components))) AS n FROM valuation_charts)
"""

VALUATION_ALIGNMENT_CHECK = """
SELECT chart_id, (n - 1)::INT AS line_no, components[n][1] AS components_team,
       per_fan[n][1] AS per_fan_team, totals[n][1] AS totals_team,
       CASE WHEN components_team || per_fan_team || totals_team IS NULL THEN 'missing'
            WHEN components_team <> per_fan_team OR per_fan_team <> totals_team THEN 'different'
       END AS problem
FROM (
    SELECT *, unnest(generate_series(2, greatest(len(components), len(per_fan), len(totals)))) AS n
    FROM valuation_charts
)
WHERE problem IS NOT NULL
"""

TEAM_VALUES = f"""(
    SELECT line[1] AS team_name, edition, max({whole("line[2]")}) AS total_value
    FROM (SELECT edition, unnest(totals[2:]) AS line FROM valuation_charts)
    GROUP BY team_name, edition HAVING total_value IS NOT NULL
)"""

VALUATION_GROWTH = f"""
WITH valued AS (FROM {TEAM_VALUES} JOIN teams USING (team_name))
SELECT v.team_name, v.edition, v.league_id, v.total_value,
       v.total_value / nullif(prior.total_value, 0) AS growth_ratio,
       rank() OVER (league ORDER BY v.total_value DESC)::INT AS place,
       v.total_value / nullif(sum(v.total_value) OVER league, 0) AS league_share
FROM valued v
LEFT JOIN valued prior ON prior.team_name = v.team_name AND prior.edition = v.edition - 1
WINDOW league AS (PARTITION BY v.league_id, v.edition)
"""

VALUATION_MAKEUP = f"""
WITH lines AS (
    SELECT chart_id, line_no, team AS team_name, edition, {whole("sport")} AS a,
           {whole("market")} AS b, {whole("stadium")} AS c, {whole("brand")} AS d,
           a + b + c + d AS component_sum, nullif(component_sum, 0) AS divisor
    FROM ({TEAM_VALUATION})
)
SELECT chart_id, line_no, team_name, edition, a / divisor AS sport_share,
       b / divisor AS market_share, c / divisor AS stadium_share, d / divisor AS brand_share,
       component_sum, total_value, total_value - component_sum AS gap
FROM lines LEFT JOIN {TEAM_VALUES} USING (team_name, edition)
WHERE team_name IS NOT NULL AND component_sum IS NOT NULL
"""
