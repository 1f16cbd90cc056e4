"""Silver, gold, report, quality and load jobs as DataFrame plans."""
