-- Each revision once, with a null year outside the panel's years.
SELECT DISTINCT revision_id, published_at, received_at, withdrawn,
       try_cast(regexp_extract(year_text, '^[ \t-\r]*\+?0*(201[3-9]|202[0-5])[ \t-\r]*$', 1) AS INTEGER) AS year,
       regexp_replace(regexp_extract(region_label, '^[^<]*'), '^ +| +$', '', 'g') AS region,
       if(withdrawn, NULL, try_cast(thousands * 1000 AS BIGINT)) AS total_employed
FROM employment_revisions
