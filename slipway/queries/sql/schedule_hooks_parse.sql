WITH texts AS (
    SELECT *, CASE WHEN is_base64_encoded IS NOT TRUE THEN body
                   WHEN regexp_full_match(
                       body, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
                   THEN try(decode(from_base64(body))) END AS text
    FROM schedule_hooks
), pieces AS (
    SELECT *, [string_split(piece, '=') FOR piece IN string_split(text, '&')] AS pairs FROM texts
), judged AS (
    SELECT *, CASE WHEN body IS NULL THEN 'no_body'
                   WHEN text IS NULL OR (is_base64_encoded AND strlen(text) > length(text))
                       THEN 'bad_encoding'
                   WHEN list_min([len(pair) FOR pair IN pairs]) < 2 THEN 'bad_piece'
                   WHEN NOT list_has_all([pair[1] FOR pair IN pairs], ['action', 'id'])
                       THEN 'missing_key'
                   ELSE 'ok' END AS status
    FROM pieces
)
SELECT delivery_id, received_at, status,
       [pair[2] FOR pair IN pairs IF status = 'ok' AND pair[1] = 'action'][-1] AS action,
       [pair[2] FOR pair IN pairs IF status = 'ok' AND pair[1] = 'id'][-1] AS appointment_id,
       [pair[2] FOR pair IN pairs IF status = 'ok' AND pair[1] = 'calendarID'][-1] AS calendar_id,
       [pair[2] FOR pair IN pairs IF status = 'ok' AND pair[1] = 'appointmentTypeID'][-1] AS type_id
FROM judged
