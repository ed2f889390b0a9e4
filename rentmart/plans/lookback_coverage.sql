-- The new and changed fact rows of the daily load by their age in days.
SELECT fact,
       greatest(DATE '2025-04-02' - day, 0) AS age_days,
       count(*) - count(state_before) AS nr_new,
       count(state_before) AS nr_changed,
       sum(count(*)) OVER (PARTITION BY fact ORDER BY age_days) / sum(count(*)) OVER (PARTITION BY fact)
           AS covered_share
FROM changed_fact_rows
WHERE state_after IS NOT NULL
GROUP BY fact, age_days
