SELECT row_number() OVER (ORDER BY doc_no) AS item_id, doc_no,
       if(count(DISTINCT currency) > 1, ';#' || string_agg(DISTINCT currency, ';#' ORDER BY currency) || ';#',
          min(currency)) AS currencies,
       array_to_string(list_sort(list(DISTINCT account_id) FILTER (account_id IS NOT NULL)), ';#TEXT;#') AS accounts,
       strftime(min(posted_at), '%Y-%m-%dT%H:%M:%SZ') AS posted, sum(amount)::VARCHAR AS total,
       CASE WHEN bool_or(NOT is_final) THEN 'False' WHEN bool_or(is_final) THEN 'True' END AS all_final
FROM ledger_entries
WHERE doc_no IS NOT NULL
GROUP BY doc_no
