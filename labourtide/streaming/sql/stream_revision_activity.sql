-- uses: distinct_revisions
SELECT make_timestamp(epoch_us(published_at))::DATE AS published_on, count(*) AS n_revisions,
       count(*) FILTER (withdrawn) AS n_withdrawn,
       count(*) FILTER (epoch_us(received_at) - epoch_us(published_at) > 86400000000) AS n_late
FROM distinct_revisions
GROUP BY published_on
