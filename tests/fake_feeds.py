"""A fake HTTP transport for feed tests; it never opens a connection.

The payloads it serves are made up for the test.
"""

import json

PAGES = {
    "https://feeds.test/remoteok": json.dumps([{"legal": "terms"}, {"id": 1, "position": "Data Engineer",
                                                                     "company": "Acme", "description": "<p>x</p>"}]),
}


def serve(url, params, timeout):
    if url in PAGES:
        return 200, {}, PAGES[url]
    if url.startswith("https://feeds.test/adzuna"):
        body = {"results": [{"id": "7", "title": params.get("what", ""), "company": {"display_name": "Beta"}}]}
        return 200, {}, json.dumps(body)
    return 404, {}, "not found"
