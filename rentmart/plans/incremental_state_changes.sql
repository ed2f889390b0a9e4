-- The fact rows that the daily load changes, by their state before and after.
SELECT fact, state_before, state_after, count(*) AS nr_rows,
       count(*) FILTER (missed.row_id IS NULL) AS nr_picked_up
FROM changed_fact_rows LEFT JOIN incremental_drift AS missed USING (fact, row_id)
GROUP BY ALL
