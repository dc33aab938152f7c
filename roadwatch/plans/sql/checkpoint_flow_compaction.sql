SELECT day, card, passes AS passes_before, passes AS passes_after FROM ({daily_checkpoint_flow_stream})
