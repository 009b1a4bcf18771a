"""Default templates for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A license text and its label. A ``min_similarity`` of 1 requires a word-for-word match.

    Only matches of ``base`` templates contribute to the match count in a license report.
    """

    label: str
    text: str
    min_similarity: float = 1.0
    base: bool = False


BASE_PHRASES = (
    LicenseTemplate("cc-by", "CC BY", base=True),
    LicenseTemplate("gpl", "General Public License", base=True),
    LicenseTemplate("reserved", "All rights reserved", base=True),
)

# Standard names of common licenses.
LICENSE_NAMES = (
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("bsd", "BSD License"),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("mpl", "Mozilla Public License"),
)

# Opening sentences of standard license notices, fuzzy-matched because projects often reword them slightly.
LICENSE_NOTICES = tuple(
    LicenseTemplate(label, text, min_similarity=0.7)
    for label, text in {
        "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
            in compliance with the License. You may obtain a copy of the License at""",
        "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted
            provided that the following conditions are met""",
        "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the
            GNU General Public License as published by the Free Software Foundation""",
        "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
            fee is hereby granted, provided that the above copyright notice and this permission notice appear in
            all copies""",
        "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
            associated documentation files (the "Software"), to deal in the Software without restriction""",
        "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
            the MPL was not distributed with this file, You can obtain one at""",
        "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to
            copy, modify, publish, use, compile, sell, or distribute this software""",
    }.items()
)

TEMPLATES = BASE_PHRASES + LICENSE_NAMES + LICENSE_NOTICES
