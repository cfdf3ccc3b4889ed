"""Reducer: ``key<TAB>count`` lines grouped by key in, one ``key<TAB>total`` per run out.

Input arrives clustered by key, so the program keeps one running total and
never holds more than one key in memory.  It also serves as a combiner.
"""

import sys


def main() -> None:
    current, total = None, 0
    for raw in sys.stdin:
        key, _, count = raw.rstrip("\n").partition("\t")
        if key != current:
            if current is not None:
                sys.stdout.write(f"{current}\t{total}\n")
            current, total = key, 0
        total += int(count)
    if current is not None:
        sys.stdout.write(f"{current}\t{total}\n")


if __name__ == "__main__":
    main()
