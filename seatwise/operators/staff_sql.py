"""Reference SQL (DuckDB dialect) for ``staff.py``, at the default dates."""

EMPLOYEE_ROSTER = """
SELECT eid, name, category AS role,
       CASE salary_type WHEN 'monthly' THEN 'full_time' WHEN 'hourly' THEN 'part_time' END AS pay_type,
       CASE WHEN salary_type = 'monthly' THEN salary END AS monthly_salary,
       CASE WHEN salary_type = 'hourly' THEN salary END AS hourly_rate,
       coalesce(category = 'instructor', false) AS is_instructor,
       CAST(coalesce(len(list_distinct(list_filter(course_areas, lambda x: x IS NOT NULL))), 0) AS INTEGER)
         AS num_areas,
       join_date, depart_date
FROM employees
"""

INSTRUCTOR_MONTH_HOURS = """
SELECT eid, CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(sum(end_time - start_time) AS DECIMAL(8,2)) AS hours
FROM sessions GROUP BY ALL
"""

# Pay for June 2021 (as_of 2021-06-30); money in integer cents, floored.
PAY_SALARY = """
WITH m AS (SELECT DATE '2021-06-01' AS ms, DATE '2021-06-30' AS me, 30 AS dim),
h AS (SELECT eid, sum(end_time - start_time) AS hours
      FROM sessions, m WHERE date BETWEEN ms AND me GROUP BY eid),
e AS (SELECT e.*, m.*, CAST(coalesce(h.hours, 0) AS DECIMAL(8,2)) AS hrs,
             CAST(least(coalesce(e.depart_date, me), me) - greatest(e.join_date, ms) + 1 AS INTEGER)
               AS days
      FROM employees e CROSS JOIN m LEFT JOIN h ON h.eid = e.eid
      WHERE e.join_date <= me AND (e.depart_date IS NULL OR e.depart_date >= ms))
SELECT eid, name,
       CASE salary_type WHEN 'monthly' THEN 'Full-time' WHEN 'hourly' THEN 'Part-time' END AS status,
       CASE WHEN salary_type = 'monthly' THEN days END AS num_work_days,
       CASE WHEN salary_type = 'hourly' THEN hrs END AS num_work_hours,
       CASE WHEN salary_type = 'hourly' THEN salary END AS hourly_rate,
       CASE WHEN salary_type = 'monthly' THEN salary END AS monthly_salary,
       CAST(CASE WHEN salary_type = 'monthly'
                 THEN CAST((CAST(salary * 100 AS BIGINT) * days) // dim AS DECIMAL(18,0)) * 0.01
                 WHEN salary_type = 'hourly'
                 THEN floor(salary * hrs * 100) * 0.01 END AS DECIMAL(12,2)) AS amount
FROM e
"""
