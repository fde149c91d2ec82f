"""Text templates for detecting common licences."""

from typing import NamedTuple


class Template(NamedTuple):
    """Licence text with its required key phrases in square brackets. Matching ignores case and punctuation.

    ``outright`` marks short phrases that name a licence explicitly and unambiguously.
    """

    label: str
    text: str
    outright: bool = False


# Standard notices, SPDX tags, and identifying sentences from each licence's published text.
TEMPLATES = (
    Template("mit", "[under the MIT License]", outright=True),
    Template("apache-2", "[Apache License, Version 2]", outright=True),
    Template("cc-by-nc", "[CC BY-NC]", outright=True),
    Template("mit", "[SPDX-License-Identifier: MIT]"),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software [without restriction]",
    ),
    Template("apache-2", "[SPDX-License-Identifier: Apache-2.0]"),
    Template("apache-2", "[apache.org/licenses/LICENSE-2.0]"),
    Template("gpl-2", "[SPDX-License-Identifier: GPL-2.0]"),
    Template("gpl-2", "the [GNU General Public License], [version 2]"),
    Template(
        "gpl-2",
        "under the terms of the [GNU General Public License] as published by the Free Software Foundation; either "
        "[version 2] of the License",
    ),
    Template("gpl-3", "[SPDX-License-Identifier: GPL-3.0]"),
    Template("gpl-3", "the [GNU General Public License], [version 3]"),
    Template(
        "gpl-3",
        "under the terms of the [GNU General Public License] as published by the Free Software Foundation, either "
        "[version 3] of the License",
    ),
    Template("lgpl", "under the terms of the [GNU Lesser General Public License]"),
    Template("agpl", "under the terms of the [GNU Affero General Public License]"),
    Template("mpl-2", "[Mozilla Public License, Version 2]"),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
    ),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Template("bsd", "[SPDX-License-Identifier: BSD]"),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee] is "
        "hereby granted",
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    Template("cc0", "[CC0 1.0] Universal"),
    Template("cc-by", "[CC BY 4.0]"),
    Template("cc-by", "[Creative Commons Attribution 4.0] International License"),
    Template("cc-by-sa", "[CC BY-SA]"),
    Template("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    Template("cc-by-nd", "[CC BY-ND]"),
    Template("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    Template("all-rights-reserved", "[All rights reserved]"),
)
