"""Helpers to feed a topic to the streaming jobs one file per micro-batch."""

from __future__ import annotations

import os

import pyarrow.parquet as pq


def split_topic(src_tables_dir: str, out_dir: str, parts: int) -> list[str]:
    """Write the topic as ``parts`` files in arrival order, oldest file first.

    File streams take files in modification-time order, so each file gets an
    explicit, increasing modification time.
    """
    table = pq.read_table(f"{src_tables_dir}/pass_messages.parquet")
    table = table.sort_by([("arrival_time", "ascending"), ("kafka_partition", "ascending"), ("kafka_offset", "ascending")])
    os.makedirs(out_dir, exist_ok=True)
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        path = f"{out_dir}/part-{i:04d}.parquet"
        pq.write_table(table.slice(lo, hi - lo), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    return paths


def hide(paths: list[str]) -> None:
    """Mark files so the file stream skips them (names starting with '_' are ignored)."""
    for p in paths:
        d, name = os.path.split(p)
        os.rename(p, f"{d}/_{name}")


def reveal(paths: list[str], base_mtime: int) -> None:
    for i, p in enumerate(paths):
        d, name = os.path.split(p)
        os.rename(f"{d}/_{name}", p)
        os.utime(p, (base_mtime + i, base_mtime + i))


def drop_last_commit(checkpoint: str) -> int:
    """Forget that the last batch was committed, as if the job died after writing.

    The restarted query then runs that batch again with the same batch id.
    """
    commits = f"{checkpoint}/commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(f"{commits}/{last}")
    crc = f"{commits}/.{last}.crc"
    if os.path.exists(crc):
        os.remove(crc)
    return last
