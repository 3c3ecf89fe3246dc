"""A stand-in receiver for tests: it stores requests in a folder instead of sending them."""

from __future__ import annotations

import json
import os
import sys
import uuid

from pyspark import cloudpickle

URL = "http://sink.invalid/upload"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FolderTransport:
    """Each request becomes ``<n>.json`` (address, type, size, headers) and ``<n>.body``; the answer is 200."""

    def __init__(self, folder: str, headers: dict[str, str] | None = None):
        self.folder = folder
        self.headers = dict(headers or {})

    def post(self, url, body, length, content_type):
        folder = self.folder.removeprefix("file:")
        os.makedirs(folder, exist_ok=True)
        n = uuid.uuid4().hex
        with open(os.path.join(folder, f"{n}.body"), "wb") as f:
            written = sum(f.write(chunk) for chunk in body)
        if written != length:
            return 400, f"{written} bytes instead of {length}"
        with open(os.path.join(folder, f"{n}.json"), "w", encoding="utf-8") as f:
            json.dump({"url": url, "content_type": content_type, "bytes": length, "headers": self.headers}, f)
        return 200, f"stored {n}"
