-- The four history tables stacked, each row with the name of its table.
SELECT 'page_view_events' AS feed, * FROM page_view_events
UNION ALL BY NAME SELECT 'listen_events' AS feed, * FROM listen_events
UNION ALL BY NAME SELECT 'auth_events' AS feed, * FROM auth_events
UNION ALL BY NAME SELECT 'status_change_events' AS feed, * FROM status_change_events
