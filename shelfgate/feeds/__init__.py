"""Jobs that apply change feeds to stored tables and build history tables from those feeds."""
