"""Data quality checks that gate publication, and audits that diagnose problems in the feed and the lake."""
