normalized AS (
  SELECT msg_seq, arrival_ts, id, utc_offset, user_id,
         regexp_replace(regexp_replace(text, '[ \t\n\x0B\f\r]+', ' ', 'g'), '^ | $', '', 'g') AS norm
  FROM english WHERE text IS NOT NULL
),
pieces AS (
  SELECT *, string_split(regexp_replace(norm, '([.!?]) ', '\1' || chr(10), 'g'), chr(10)) AS parts FROM normalized
),
sentences AS (
  SELECT msg_seq, arrival_ts, id, utc_offset, user_id,
         CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS pos, unnest(parts) AS sentence
  FROM pieces
),
checked AS (
  SELECT *,
         CASE WHEN length(sentence) = 0 THEN 'empty'
              WHEN regexp_matches(sentence, '(^|[ \t\n\x0B\f\r])https?://') THEN 'link'
              WHEN regexp_matches(sentence, '(^|[ \t\n\x0B\f\r])@[^ \t\n\x0B\f\r]') THEN 'mention'
              WHEN regexp_matches(sentence, '[^\x00-\x7F]') THEN 'non_ascii'
         END AS reason
  FROM sentences
)
