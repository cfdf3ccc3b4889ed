"""Mapper: one access-log line in, ``day<TAB>1`` out for lines that name a day.

The day is the text after the first '[' up to the next ':'.
"""

import re
import sys

DAY = re.compile(r"^[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}$")


def main() -> None:
    for raw in sys.stdin:
        line = raw.rstrip("\n")
        start = line.find("[")
        if start < 0:
            continue
        end = line.find(":", start + 1)
        if end < 0:
            continue
        day = line[start + 1 : end]
        if DAY.match(day):
            sys.stdout.write(f"{day}\t1\n")


if __name__ == "__main__":
    main()
