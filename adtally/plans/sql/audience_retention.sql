WITH seen AS (SELECT uuid, day FROM archive WHERE ts IS NOT NULL AND uuid <> ''),
cohorts AS (SELECT uuid, min(day) AS cohort_day FROM seen GROUP BY ALL),
sizes AS (SELECT cohort_day, count(*) AS cohort_users FROM cohorts GROUP BY ALL)
SELECT cohort_day, (day - cohort_day)::INTEGER AS days_since, count(DISTINCT uuid) AS active_users,
       cohort_users, active_users / cohort_users AS retention
FROM seen JOIN cohorts USING (uuid) JOIN sizes USING (cohort_day)
GROUP BY cohort_day, day, cohort_users
