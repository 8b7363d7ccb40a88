SELECT request_id, season, round, requested_at FROM fetch_requests q
WHERE season IS NOT NULL AND season <> '' AND round IS NOT NULL AND round <> ''
  AND NOT EXISTS (SELECT 1 FROM race_payloads p WHERE CAST(p.season AS VARCHAR) = q.season AND p.races.round = q.round)
