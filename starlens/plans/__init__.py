"""Jobs that write tables: loading, layout, materialized views, feed merges, daily runs."""
