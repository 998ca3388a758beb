"""Streaming test helpers for producing messages and injecting failures."""

import os
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException

from tests.support import messages, write_table
from tieweave.folders import Folder
from tieweave.sources.topics import ArchivedTopic

CRASH_MESSAGE = "crash staged by the test"


class Topic:
    """A file-backed topic that tests can append messages to."""

    def __init__(self, spark, path):
        self.path = path / "edge_messages.parquet"
        self.sent = 0
        self.path.mkdir(parents=True)
        self.stream = ArchivedTopic(Folder(spark, str(self.path))).stream

    def add_rows(self, rows):
        file_path = self.path / f"{len(os.listdir(self.path))}.parquet"
        write_table(self.path / "_arriving", "edge_messages", rows)
        self.sent += len(rows)
        return (self.path / "_arriving").rename(file_path)

    def add(self, *payloads):
        return self.add_rows(messages(payloads, self.sent))


def crash_once_after_each_table_is_written(monkeypatch):
    original_staged = Folder.staged
    crashed_paths = set()

    @contextmanager
    def commit_then_crash(folder, name):
        with original_staged(folder, name) as staging:
            yield staging
        if folder.path not in crashed_paths:
            crashed_paths.add(folder.path)
            raise RuntimeError(CRASH_MESSAGE)

    monkeypatch.setattr(Folder, "staged", commit_then_crash)
    return crashed_paths


def restart_until_done(run_stream):
    while True:
        try:
            return run_stream()
        except StreamingQueryException as error:
            assert CRASH_MESSAGE in str(error)
