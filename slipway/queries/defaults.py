"""Default reporting years for the queries."""

REPORT_YEAR = 2023
OPEN_YEAR = 2024
CAMPAIGN_YEAR = 2022
CAMPAIGN_PRIOR_YEARS = (2021, 2020)
