"""Jobs and reports over the feed tables, each a function of (spark, tables folder)."""
