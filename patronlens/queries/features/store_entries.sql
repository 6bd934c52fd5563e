-- Entries of the feature store, with numeric text as doubles and other text in number fields as null.
SELECT feature_key, regexp_matches(feature_key, '^customer:[^:]*:') AS is_profile,
       regexp_extract(feature_key, '^customer:([^:]*):', 1) AS account_id,
       regexp_replace(feature_key, '^customer:[^:]*:', '') AS customer_id,
       coalesce(expires_at > TIMESTAMP '2025-06-30 18:00:00', true) AS unexpired,
       expires_at, lifecycle_state, clv_tier, updated_at AS updated_text,
       list_filter(
           [try_cast(regexp_extract(
               COLUMNS(* EXCLUDE (feature_key, expires_at, lifecycle_state, clv_tier)),
               '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1
           ) AS DOUBLE)],
           lambda number: isfinite(number)
       )[1]
FROM feature_hashes
