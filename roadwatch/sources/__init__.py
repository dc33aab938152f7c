"""Readers and decoders for the four inputs.

* pass history -- passes already decoded and landed (``tables``)
* the pass topic -- raw JSON messages with topic coordinates (``messages``)
* the checkpoint location file, loaded several times (``checkpoint_file``)
* the watchlist edit log (``watchlist``)
"""
