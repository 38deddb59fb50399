"""Jobs over the published team valuation charts."""
