SELECT event_id, ts, user_id, event_type
FROM (
    SELECT e.event_id, e.ts, e.user_id, e.event_type
    FROM events e
    JOIN (
        SELECT user_id, event_type, ts FROM events
        WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL
        ORDER BY ts DESC, event_id DESC LIMIT 1
    ) l ON e.user_id = l.user_id AND e.ts BETWEEN l.ts - INTERVAL 60 MINUTE AND l.ts
    ORDER BY e.ts DESC, e.event_id DESC
    LIMIT 500
) newest
WHERE event_type = (
    SELECT event_type FROM events
    WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL
    ORDER BY ts DESC, event_id DESC LIMIT 1
)
