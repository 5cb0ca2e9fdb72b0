"""The names and standard notices of common licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """License text to search for and its minimum match score (1 requires an exact word match)."""

    name: str
    label: str
    text: str
    min_score: float = 1.0


def _build_phrase_templates(
    labels_by_phrase: dict[str, str],
) -> tuple[LicenseTemplate, ...]:
    return tuple(
        LicenseTemplate(phrase, label, phrase)
        for phrase, label in labels_by_phrase.items()
    )


# The names of the three most common software licenses.
BASE_PHRASES = _build_phrase_templates(
    {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
)

# Other short license and copyright phrases. Creative Commons codes include the major version so
# that they do not match as a prefix of a stricter license's code.
OTHER_PHRASES = _build_phrase_templates(
    {
        "all rights reserved": "all-rights-reserved",
        "bsd license": "bsd",
        "mozilla public license": "mpl",
        "lesser general public license": "lgpl",
        "affero general public license": "agpl",
        "cc0 1.0": "cc0",
    }
    | {
        f"{code} {version}": code
        for code in (
            "cc-by",
            "cc-by-sa",
            "cc-by-nd",
            "cc-by-nc",
            "cc-by-nc-sa",
            "cc-by-nc-nd",
        )
        for version in (2, 3, 4)
    }
)

# The opening sentences of the notices that these licenses ask their users to include.
NOTICES = tuple(
    LicenseTemplate(f"{label} notice", label, text, min_score=0.7)
    for label, text in {
        "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of
            this software and associated documentation files (the "Software"), to deal in the
            Software without restriction, including without limitation the rights to use, copy,
            modify, merge, publish, distribute, sublicense, and/or sell copies of the Software""",
        "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
            this file except in compliance with the License. You may obtain a copy of the
            License""",
        "gpl": """This program is free software: you can redistribute it and/or modify it under the
            terms of the GNU General Public License as published by the Free Software Foundation""",
        "bsd": """Redistribution and use in source and binary forms, with or without modification,
            are permitted provided that the following conditions are met: Redistributions of source
            code must retain the above copyright notice""",
        "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License,
            v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one""",
        "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose
            with or without fee is hereby granted, provided that the above copyright notice and
            this permission notice appear in all copies.""",
        "unlicense": """This is free and unencumbered software released into the public domain.
            Anyone is free to copy, modify, publish, use, compile, sell, or distribute this
            software""",
    }.items()
)

TEMPLATES = BASE_PHRASES + OTHER_PHRASES + NOTICES
