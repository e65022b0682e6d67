-- uses: memberships_report
SELECT coalesce(COLUMNS(*), '') FROM memberships_report
