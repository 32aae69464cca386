-- Each record of the feed as typed values, with the reason why each field fails, if it does.
SELECT *,
       [if(length(doc_no) > 16, 'width', NULL),
        if(f[2] IS NOT NULL AND account_id IS NULL, 'conversion', NULL),
        if(f[3] IS NOT NULL AND territory IS NULL, 'conversion', NULL),
        if(f[4] IS NOT NULL AND posted_at IS NULL, 'conversion', NULL),
        if(f[5] IS NOT NULL AND amount IS NULL, 'conversion', NULL),
        if(f[6] IS NOT NULL AND NOT coalesce(isfinite(rate), false), 'conversion', NULL),
        if(is_final IS NULL, 'conversion', NULL),
        if(length(currency) > 3, 'width', NULL),
        if(length(memo) > 40, 'width', NULL),
        if(f[10] IS NOT NULL AND row_guid IS NULL, 'conversion', NULL),
        if(f[11] IS NOT NULL AND seal_hex IS NULL, 'conversion', if(length(seal_hex) > 16, 'width', NULL))
       ] AS reasons
FROM (
    SELECT *,
           list_transform(f, lambda field: trim(field, ' ')) AS t,
           f[1] AS doc_no,
           if(regexp_full_match(t[2], '-?\d+'), try_cast(t[2] AS BIGINT), NULL) AS account_id,
           if(regexp_full_match(t[3], '-?\d+'), try_cast(t[3] AS UTINYINT)::SMALLINT, NULL) AS territory,
           if(regexp_full_match(t[4], '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?'),
              try_cast(rtrim(t[4], 'Z') AS TIMESTAMP), NULL) AS posted_at,
           if(regexp_full_match(t[5], '-?\d+(\.\d+)?'), try_cast(t[5] AS DECIMAL(19, 4)), NULL) AS amount,
           if(regexp_full_match(t[6], '-?\d+(\.\d+)?([eE][-+]?\d+)?'), try_cast(t[6] AS DOUBLE), NULL) AS rate,
           CASE WHEN lower(t[7]) IN ('1', 'true') THEN true
                WHEN lower(t[7]) IN ('0', 'false') OR f[7] IS NULL THEN false END AS is_final,
           coalesce(f[8], 'XXX') AS currency,
           f[9] AS memo,
           nullif(regexp_extract(regexp_replace(lower(t[10]), '^\{(.*)\}$', '\1'),
                                 '^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$'), '') AS row_guid,
           nullif(regexp_extract(lower(t[11]), '^([0-9a-f]{2})+$'), '') AS seal_hex
    FROM feed_fields
)
