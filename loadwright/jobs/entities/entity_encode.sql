WITH escaped AS (
    SELECT *, list_transform([doc_no, nullif(memo, '')], lambda t: replace(replace(replace(replace(replace(t,
                  '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&apos;')) AS texts
    FROM ledger_entries
)
SELECT entry_key,
       concat('<d:PartitionKey>', texts[1], '</d:PartitionKey><d:RowKey>', entry_key, '</d:RowKey>',
              array_to_string(list_transform(
                  [['account_id', 'Int64', account_id::VARCHAR],
                   ['territory', 'Int32', territory::VARCHAR],
                   ['posted_at', 'DateTime', strftime(posted_at, '%Y-%m-%dT%H:%M:%S')],
                   ['is_final', 'Boolean', CASE is_final WHEN true THEN 'True' WHEN false THEN 'False' END],
                   ['memo', 'String', texts[2]]],
                  lambda p: '<d:' || p[1] || ' m:type="Edm.' || p[2] || '"'
                            || coalesce('>' || p[3] || '</d:' || p[1] || '>', ' m:null="true"/>')
              ), '')) AS properties_xml
FROM escaped
