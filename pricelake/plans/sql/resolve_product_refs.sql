WITH v AS (SELECT priority, ref, regexp_replace(ref, '^\s+|\s+$', '', 'g') AS v, pin_group FROM watch_pins)
SELECT priority, ref,
  CASE WHEN regexp_full_match(upper(v), '[A-Z]{3}[0-9]+') THEN upper(v)
       WHEN regexp_matches(v, '/p/[A-Z]{3}[0-9]+') THEN regexp_extract(v, '/p/([A-Z]{3}[0-9]+)', 1) END AS product_id,
  CASE WHEN regexp_full_match(upper(v), '[A-Z]{3}[0-9]+') OR regexp_matches(v, '/p/[A-Z]{3}[0-9]+') THEN NULL
       WHEN regexp_matches(v, '(^|/)[A-Z]{3}-[0-9]+') THEN 'listing_link' ELSE 'unrecognised' END AS reject_reason,
  pin_group
FROM v
