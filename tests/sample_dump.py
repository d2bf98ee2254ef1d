"""A small synthetic dump with one example of each edge case."""

from pathlib import Path

SAMPLE_DUMP = """\
# banner line
Total items: 8

Id:   0
ASIN: 0000000000
  discontinued product

Id:   1
ASIN: 0000000011
  title: Notes on rating: a group: study
  group: Book
  salesrank: 500
  similar: 5  B000000022  0000000033  0000000044  0000000055  9999999999
  categories: 2
   |Books[1]|Subjects[2]|Arts & Crafts[3]
   |Books[1]|Guides [Pocket][4]
  reviews: total: 9  downloaded: 7  avg rating: 3.5
    2001-1-2  cutomer: AAAAAAAAAAAAA1  rating: 5  votes:  10  helpful:   9
    2001-1-2  cutomer:  AAAAAAAAAAAA2  rating: 2  votes:   4  helpful:   4
    2001-1-5  cutomer: AAAAAAAAAAAAA3  rating: 4  votes:   5  helpful:   4
    2001-10-1  cutomer: AAAAAAAAAAAAA4  rating: 4  votes:   0  helpful:   0
    2002-2-3  cutomer: AAAAAAAAAAAAA5  rating: 1  votes:  12  helpful:  12
    2002-2-3  cutomer: AAAAAAAAAAAAA6  rating: 3  votes:   3  helpful:   1
    2002-11-30  cutomer: AAAAAAAAAAAAA1  rating: 4  votes:   2  helpful:   2

Id:   2
ASIN: B000000022
  title: Canções
  group: Music
  salesrank: 100
  similar: 0
  categories: 0
  reviews: total: 1  downloaded: 1  avg rating: 5
    2000-12-31  cutomer: AAAAAAAAAAAAA7  rating: 5  votes:   1  helpful:   1

Id:   3
ASIN: 0000000033
  discontinued product

Id:   4
ASIN: 0000000044
  title: Unranked
  group: Book
  salesrank: -1
  similar: 1  0000000011
  categories: 0
  reviews: total: 1  downloaded: 1  avg rating: 5
    2003-1-1  cutomer: AAAAAAAAAAAAA8  rating: 5  votes:   8  helpful:   7

Id:   5
ASIN: 0000000055
  title: Two-word group
  group: Video Games
  salesrank: 500
  similar: 0
  categories: 0
  reviews: total: 0  downloaded: 0  avg rating: 0

Id:   6
ASIN: 0000000066
  title: Bad date
  group: Video
  salesrank: 0
  similar: 0
  categories: 0
  reviews: total: 1  downloaded: 1  avg rating: 2
    2003-13-40  cutomer: AAAAAAAAAAAAA9  rating: 2  votes:   0  helpful:   0

Id:   7
ASIN: 0000000077
  title: Last record
  group: Book
  salesrank: 500
  similar: 0
  categories: 0
  reviews: total: 0  downloaded: 0  avg rating: 0"""

# A later file with a duplicate of a product above, a record missing its ASIN, and one with more reviews than its total.
INCREMENTAL_DUMP = """\
Id:   8
ASIN: 0000000011
  group: DVD
  salesrank: 1
  reviews: total: 1  downloaded: 1  avg rating: 5
    2004-1-1  cutomer: AAAAAAAAAAAAB1  rating: 5  votes:  99  helpful:  99
Id:   9
  title: Nameless
Id:   10
ASIN: 0000000100
  group: DVD
  salesrank: 7
  reviews: total: 1  downloaded: 2  avg rating: 3
    2004-1-1  cutomer: AAAAAAAAAAAAB2  rating: 3  votes:   1  helpful:   1
    2004-1-2  cutomer: AAAAAAAAAAAAB3  rating: 1  votes:   9  helpful:   9
"""


def to_line_rows(*texts: str) -> list[tuple[int, int, str]]:
    """Return (file_id, line_no, line) rows, treating each text as one file."""
    return [
        (file_id, line_no, line)
        for file_id, text in enumerate(texts, 1)
        for line_no, line in enumerate(text.removesuffix("\n").split("\n"), 1)
    ]


def write_dump_files(output_dir: Path, *texts: str) -> str:
    """Write each text to its own dump file and return the directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for file_id, text in enumerate(texts, 1):
        (output_dir / f"crawl-{file_id}.txt").write_bytes(text.encode())
    return str(output_dir)
