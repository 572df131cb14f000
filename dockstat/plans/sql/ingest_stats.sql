-- Per-instance totals from the pipeline event log.
SELECT labels['instance'] AS instance,
       coalesce(sum(value) FILTER (WHERE metric = 'messages_produced_total' AND labels['status'] = 'success'), 0) AS produced_ok,
       coalesce(sum(value) FILTER (WHERE metric = 'messages_produced_total' AND labels['status'] = 'error'), 0) AS produced_errors,
       coalesce(sum(value) FILTER (WHERE metric = 'messages_consumed_total'), 0) AS consumed,
       coalesce(sum(value) FILTER (WHERE metric = 'rows_inserted_total'), 0) AS rows_inserted,
       count(*) FILTER (WHERE metric = 'batch_processing_seconds') AS insert_batches,
       coalesce(sum(value) FILTER (WHERE metric = 'insertion_errors_total'), 0) AS insert_errors,
       coalesce(sum(value) FILTER (WHERE metric = 'api_calls_total'), 0) AS api_calls,
       coalesce(sum(value) FILTER (WHERE metric = 'api_errors_total'), 0) AS api_errors
FROM pipeline_events GROUP BY 1
