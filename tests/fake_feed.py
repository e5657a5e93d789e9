"""An in-process stand-in for the permit service, serving made-up records from a JSON file."""

import json


class FakeTransport:
    def __init__(self, options):
        with open(options["fake_data"]) as f:
            self.data = json.load(f)

    def login(self, url, client_id, login, password_sha256):
        assert len(password_sha256) == 64
        return "made-up-token"

    def get(self, url, params, token):
        assert token == "made-up-token"
        if "log" in self.data:  # what was asked, for tests that look at it
            with open(self.data["log"], "a") as f:
                f.write(json.dumps(params) + "\n")
        offset, limit = params["offset"], params["limit"]
        if offset in self.data.get("broken_offsets", []):
            return 500, "text/plain", "broken"
        flaky = self.data.get("flaky_offsets", [])
        if offset in flaky:
            flaky.remove(offset)
            with open(self.data["path"], "w") as f:
                json.dump(self.data, f)
            return 503, "text/plain", "unavailable"
        recs = [r for r in self.data["records"] if params.get("dateModification", "") <= r["DateModificationDossier"]]
        return 200, "application/json; charset=utf-8", json.dumps(recs[offset:offset + limit])
