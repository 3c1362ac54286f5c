"""MongoDB as a target of the document sink.

The sink talks to a collection through two calls, both idempotent so that a
replayed micro-batch changes nothing:

* ``insert_many(docs)`` inserts documents and ignores ids already present;
* ``upsert_many(docs)`` replaces the document with the same id or inserts it.
"""

from __future__ import annotations

from collections.abc import Iterable


class MongoCollection:
    """A MongoDB collection behind the sink calls (needs pymongo on the executors)."""

    def __init__(self, uri: str, database: str, collection: str):
        import pymongo

        self._client = pymongo.MongoClient(uri)
        self._coll = self._client[database][collection]

    def insert_many(self, docs: Iterable[dict]) -> int:
        """Insert unordered; duplicate-id errors (a replayed batch) are ignored, others raised."""
        from pymongo.errors import BulkWriteError

        docs = list(docs)
        if not docs:
            return 0
        try:
            return len(self._coll.insert_many(docs, ordered=False).inserted_ids)
        except BulkWriteError as e:
            if any(err.get("code") != 11000 for err in e.details.get("writeErrors", [])):
                raise
            return e.details.get("nInserted", 0)

    def upsert_many(self, docs: Iterable[dict]) -> int:
        """Replace or insert each document by its id in one unordered bulk write."""
        from pymongo import ReplaceOne

        ops = [ReplaceOne({"_id": d["_id"]}, d, upsert=True) for d in docs]
        if not ops:
            return 0
        self._coll.bulk_write(ops, ordered=False)
        return len(ops)

    def close(self) -> None:
        """Close the client."""
        self._client.close()


class MongoCollectionFactory:
    """Picklable factory of :class:`MongoCollection`; connection settings come from the caller."""

    def __init__(self, uri: str, database: str, collection: str):
        self.uri, self.database, self.collection = uri, database, collection

    def __call__(self) -> MongoCollection:
        return MongoCollection(self.uri, self.database, self.collection)
