"""``python -m chainfold <job> --input ... --output ...``: see :mod:`chainfold.cli`."""

from chainfold.cli import main

if __name__ == "__main__":
    print(main())
