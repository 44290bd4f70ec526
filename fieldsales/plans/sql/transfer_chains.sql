WITH RECURSIVE moves AS (SELECT seq, old_rep_id, new_rep_id FROM rep_transfers WHERE old_rep_id <> new_rep_id),
walk(start_rep, cur, at_seq, hops) AS (
  SELECT DISTINCT rep_id, rep_id, CAST(-9223372036854775807 AS BIGINT), 0 FROM shops WHERE rep_id IS NOT NULL
  UNION ALL
  SELECT w.start_rep, m.new_rep_id, m.seq, w.hops + 1
  FROM walk w JOIN moves m ON m.old_rep_id = w.cur AND m.seq > w.at_seq
  WHERE m.seq = (SELECT min(m2.seq) FROM moves m2 WHERE m2.old_rep_id = w.cur AND m2.seq > w.at_seq)),
fin AS (SELECT start_rep, arg_max(cur, hops) AS final_rep, max(hops) AS hops FROM walk GROUP BY start_rep)
SELECT s.client_id, f.start_rep AS start_rep_id, f.final_rep AS final_rep_id, CAST(f.hops AS INTEGER) AS hops
FROM shops s JOIN fin f ON f.start_rep = s.rep_id
WHERE f.hops > 0
