"""A fake API for tests. It needs no network access and logs every request to a file."""

from __future__ import annotations

import json
import sys
from dataclasses import dataclass
from pathlib import Path

from pyspark import TaskContext, cloudpickle

from loadbay.sources.transport import Record, Response, Send

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class FakeApi:
    """Replays each URL's `script` in order, repeating the last entry. Entries are pages, status codes or errors to raise."""

    script: dict[str, list[object]]
    journal: Path

    def requests(self) -> list[tuple[str, str]]:
        """Return the partition ID and URL of every logged request."""
        return (
            [tuple(line.split()) for line in self.journal.read_text().splitlines()]
            if self.journal.exists()
            else []
        )

    def urls(self) -> list[str]:
        return [url for _, url in self.requests()]

    def open(self) -> Send:
        def send(request: Record) -> Response:
            responses = self.script.get(request["url"], [404])
            response = responses[
                min(self.urls().count(request["url"]), len(responses) - 1)
            ]
            with self.journal.open("a") as log_file:
                log_file.write(f"{TaskContext.get().partitionId()} {request['url']}\n")
            if isinstance(response, Exception):
                raise response
            return (
                Response(response, None)
                if isinstance(response, int)
                else Response(200, json.dumps(response))
            )

        return send
