"""Unoptimized reference scraper built on the standard library, used to validate the page jobs."""

from html.parser import HTMLParser
from urllib.parse import urldefrag, urljoin, urlsplit
from xml.etree.ElementTree import Element, SubElement


class _TreeParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("document")]

    def handle_starttag(self, tag, attrs):
        if tag in ("li", "p") and self.open[-1].tag == tag:
            self.open.pop()
        element = SubElement(
            self.open[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("br", "img", "input", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.open):
            while self.open.pop().tag != tag:
                continue

    def handle_data(self, data):
        parent = self.open[-1]
        if len(parent):
            parent[-1].tail = (parent[-1].tail or "") + data
        else:
            parent.text = (parent.text or "") + data


def read(body):
    parser = _TreeParser()
    parser.feed(body or "")
    parser.close()
    return parser.open[0]


def text(*elements):
    return "".join(chunk for element in elements for chunk in element.itertext())


def words(*elements):
    return " ".join(text(*elements).split())


def target(base_url, link):
    href = link.get("href", "#").strip()
    resolved = urldefrag(urljoin(base_url, href)).url
    return (
        resolved if not href.startswith("#") and resolved.startswith("http") else None
    )


def extract_detail_record(document):
    name_links = document.findall(".//h1/strong[@itemprop='name']/a")
    actions = document.findall(".//ul[@class='pagehead-actions']/li")
    counts = {
        f"{label.lower()}_count": words(
            *(
                a
                for item in actions
                if label in text(item)
                for a in item.findall("a[2]")
            )
        )
        for label in ("Watch", "Star", "Fork")
    }
    return name_links and {
        "owner": text(*document.findall(".//h1//a[@rel='author']")),
        "repo_name": text(*name_links),
        "description": words(*document.findall(".//span[@itemprop='about']")),
        "tags": "|".join(
            map(words, document.findall(".//div[@id='topics-list-container']/div/a"))
        ),
        **counts,
        "last_commit": text(*document.findall(".//span[@itemprop='dateModified']/*")),
    }


class InMemoryWeb:
    """Stored pages, parsed and held in memory."""

    def __init__(self, rows):
        sorted_rows = sorted(rows, key=lambda row: (row["fetched_at"], row["page_id"]))
        self.fetches = [row | {"document": read(row["body"])} for row in sorted_rows]
        self.served = [row for row in self.fetches if row["status_code"] == 200]
        self.pages = {row["url"]: row for row in self.fetches}
        self.documents = {
            url: page["document"]
            for url, page in self.pages.items()
            if page["status_code"] == 200
        }

    def status(self, url):
        return self.pages.get(url, {}).get("status_code")

    def links(self, url, xpath=".//a[@href]"):
        anchors = self.documents[url].findall(xpath) if url in self.documents else []
        return list(filter(None, (target(url, link) for link in anchors)))

    def redirects(self, url):
        return self.status(url) in (301, 302, 303, 307, 308)

    def next_url(self, url):
        location = self.redirects(url) and self.pages[url]["redirect_to"]
        return urldefrag(urljoin(url, location)).url if location else None

    def leads_to(self, url):
        return self.links(url) + list(filter(None, [self.next_url(url)]))

    def follow_redirects(self, url):
        visited = [url]
        while True:
            stop_conditions = {
                "missing": url not in self.pages,
                "resolved": not self.redirects(url),
                "no_location": self.next_url(url) is None,
                "loop": self.next_url(url) in visited,
                "too_long": len(visited) == 10,
            }
            for outcome, is_met in stop_conditions.items():
                if is_met:
                    return outcome, len(visited), url, self.status(url)
            url = self.next_url(url)
            visited.append(url)


def breadth_first_search(seeds, get_neighbors, allowed_hosts):
    """Map each reachable URL to its minimum depth and parent, breaking ties by lowest parent URL."""
    visited = {}
    frontier = [(url, None) for url in seeds]
    depth = 0
    while frontier:
        new_urls = []
        for url, parent in frontier:
            if url not in visited and (
                not allowed_hosts or urlsplit(url).hostname in allowed_hosts
            ):
                visited[url] = (depth, parent)
                new_urls.append(url)
        frontier = [
            (url, parent)
            for parent in sorted(new_urls)
            for url in get_neighbors(parent)
        ]
        depth = depth + 1
    return visited
