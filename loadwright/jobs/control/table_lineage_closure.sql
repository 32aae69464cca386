WITH RECURSIVE links AS (
    SELECT DISTINCT source_table, target_table FROM defined_tasks
    WHERE source_type = 'Table' AND target_type = 'Table' AND source_table <> target_table
), reached(upstream, downstream, hops) USING KEY (upstream, downstream) AS (
    SELECT source_table, target_table, 1 FROM links
    UNION ALL
    SELECT DISTINCT upstream, target_table, hops + 1
    FROM reached JOIN links ON downstream = source_table
    WHERE NOT EXISTS (SELECT 1 FROM recurring.reached known
                      WHERE known.upstream = reached.upstream AND known.downstream = links.target_table)
)
SELECT * FROM reached WHERE upstream <> downstream
