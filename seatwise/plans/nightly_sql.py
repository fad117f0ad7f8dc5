"""Reference SQL (DuckDB dialect) for the month-end close in ``nightly.py`` (June 2021)."""

import datetime as dt

from seatwise.operators import fees_sql, staff_sql

MONTHLY_CLOSE = f"""
SELECT 'pay_salary' AS report, CAST(count(*) AS BIGINT) AS "rows",
       CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS total FROM ({staff_sql.PAY_SALARY})
UNION ALL
SELECT 'view_summary_report', count(*), CAST(coalesce(sum(total_salaries), 0) AS DECIMAL(20,2))
FROM ({fees_sql.summary_sql(dt.date(2021, 6, 30), 1)})
UNION ALL
SELECT 'view_manager_report', count(*), CAST(coalesce(sum(total_registration_fee), 0) AS DECIMAL(20,2))
FROM ({fees_sql.VIEW_MANAGER_REPORT})
"""
