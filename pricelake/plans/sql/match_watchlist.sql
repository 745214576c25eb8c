-- uses: search_candidates
WITH t AS (
  SELECT c.*, w.include AS inc, w.exclude AS exc,
    concat_ws(' ', CASE WHEN c.model <> '' THEN c.model END, CASE WHEN c.name <> '' THEN c.name END) AS txt
  FROM search_candidates c JOIN watch_rules w ON w.priority = c.priority
)
SELECT priority, rule_name, rank, product_id, name, domain_id,
  coalesce((inc IS NULL OR inc = '' OR regexp_matches(txt, '(?i)' || inc))
    AND (exc IS NULL OR exc = '' OR NOT regexp_matches(txt, '(?i)' || exc)), false) AS matched
FROM t
