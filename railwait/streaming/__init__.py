"""Structured Streaming jobs that keep result tables up to date and resume from checkpoints.

No job uses a watermark, because rows can arrive more than a day late and must still be counted.
State is either bounded by the size of the rail network or stored on disk, where each micro-batch
reads only the partitions or keys it has rows for.

Every job takes a ``progress`` folder for its checkpoint and a trigger interval, ``every``. Pass a
value such as ``"10 seconds"`` to keep running, or ``None`` to process the available data and stop.
"""
