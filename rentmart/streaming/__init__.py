"""Structured Streaming jobs that keep stored tables up to date.

No job uses a watermark, so late data is never dropped. Jobs that keep the latest version of each id are
stateless, because the target table orders the versions. Jobs that count or look up by key keep their
state in RocksDB.
"""
