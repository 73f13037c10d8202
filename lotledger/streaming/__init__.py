"""Structured Streaming jobs.

Captures can arrive days late and must still be processed, so no job sets a watermark. Job state is
therefore either bounded by the number of plates or stored in date-partitioned Parquet, where a
micro-batch reads only the days it affects. Every job can be stopped at any point and restarted
from its checkpoint.
"""
