-- uses: stg_event_type
SELECT event_type_sk, event_type_code FROM stg_event_type
