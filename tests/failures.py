"""Fault injection helpers that fail a job at a specific write."""

from tillworks.storage.loads import LoadTable


class InjectedFailure(Exception):
    """A failure raised deliberately by a test."""


def inject_write_failure(table: LoadTable, after_writing: bool) -> None:
    """Patch this table instance to fail just before storing a load, or just after storing and publishing it."""
    original_store = table.store

    def failing_store(*args) -> None:
        if after_writing:
            original_store(*args)
            table.publish()
        raise InjectedFailure("power cut")

    table.store = failing_store
