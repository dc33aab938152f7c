"""The named jobs: each is a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the input tables as Parquet datasets
(``pass_history``, ``pass_messages``, ``checkpoint_feed``,
``watchlist_edits``).  ``history`` holds the jobs over the landed pass
history, ``topic`` the jobs over the raw pass topic, ``dimensions`` the
checkpoint and watchlist jobs, and ``streams`` the Structured Streaming
jobs run to the end of the topic.
"""
