"""A hand-checked set of yearly flight files and an airport lookup.

Ten invented flights over three years cover an early arrival, a NaN, a null
Year, null flags, a null origin, an unknown airport, a state without
flights, null and NA states, and states that skip a year.
"""

from __future__ import annotations

from pathlib import Path

HEADER = "Year,Month,FlightNum,ArrDelay,DepDelay,Origin,Dest,Distance,Cancelled,CancellationCode,Diverted"

YEAR_FILES = {
    1987: [
        "1987,10,1,10,5,LAX,JFK,2500,0,NA,0",
        "1987,10,2,-4,NaN,SFO,LAX,300,0,NA,0",
        "1987,11,3,NA,NA,JFK,LAX,2500,1,A,0",
        "1987,12,4,14,9,ZZZ,SFO,NA,0,NA,0",
    ],
    1988: [
        "1988,1,5,30,25,LAX,SFO,300,0,NA,0",
        "1988,2,6,NA,3,LAX,JFK,2500,0,NA,1",
        "1988,3,7,10,0,XNA,XNL,200,0,NA,0",
        "1988,4,8,0,0,NA,ZZZ,600,0,NA,0",
    ],
    1989: [
        "1989,5,9,6,2,JFK,LAX,2500,0,NA,0",
        "NA,6,10,4,1,XNL,XNA,200,NA,NA,NA",
    ],
}

AIRPORTS_CSV = "iata,state\nLAX,CA\nSFO,CA\nJFK,NY\nORD,IL\nXNA,NA\nXNL,\n"


def write_fixture(folder: Path, files: dict[int, list[str]] = YEAR_FILES, header: str = HEADER) -> Path:
    folder.mkdir(parents=True, exist_ok=True)
    for year, lines in files.items():
        (folder / f"{year}.csv").write_text("\n".join([header, *lines]) + "\n")
    (folder / "airports.csv").write_text(AIRPORTS_CSV)
    return folder
