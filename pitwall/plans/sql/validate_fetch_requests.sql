SELECT request_id, (season <> '' AND round <> '') IS TRUE AS valid,
       CASE WHEN season <> '' AND round <> ''
            THEN 'https://racing-feed.example.test/api/' || season || '/' || round || '/race' END AS url
FROM fetch_requests
