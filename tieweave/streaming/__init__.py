"""Structured Streaming jobs that update tables incrementally.

Messages can arrive days late and must still be processed, so no job sets a watermark. Each micro-batch updates and
writes only the affected rows. Results do not depend on batch boundaries, and replaying a batch is idempotent.
"""
