"""Reports, rosters and audits derived from shop orders."""
