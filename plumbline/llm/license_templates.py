"""Text templates for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license text and the minimum similarity (0 to 1) a span needs to be assigned ``label``."""

    label: str
    text: str
    min_similarity: float = 1.0


# Phrases whose occurrences are counted in every scan.
BASE_PHRASES = (
    Template("mit", "under the MIT license"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)

# Names and SPDX tags of common licenses. They can differ by one word, so they must match exactly.
NAMES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Template("bsd", "SPDX-License-Identifier: BSD"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("gpl-2", "GNU General Public License, version 2"),
    Template("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    Template("gpl-3", "GNU General Public License, version 3"),
    Template("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("mpl-2", "Mozilla Public License, v. 2.0"),
)

# The opening sentences of the standard notices, which are often reflowed and lightly edited.
NOTICES = tuple(
    Template(label, text, min_similarity=0.8)
    for label, text in {
        "apache-2": """Licensed under the Apache License, Version 2.0 (the "License"); you may not
            use this file except in compliance with the License. You may obtain a copy of the
            License at""",
        "bsd": """Redistribution and use in source and binary forms, with or without modification,
            are permitted provided that the following conditions are met""",
        "gpl": """This program is free software: you can redistribute it and/or modify it under the
            terms of the GNU General Public License as published by the Free Software Foundation""",
        "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose
            with or without fee is hereby granted, provided that the above copyright notice and
            this permission notice appear in all copies""",
        "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of
            this software and associated documentation files (the "Software"), to deal in the
            Software without restriction, including without limitation the rights to use, copy,
            modify, merge, publish, distribute, sublicense, and/or sell copies of the Software""",
        "unlicense": "This is free and unencumbered software released into the public domain",
    }.items()
)

TEMPLATES = BASE_PHRASES + NAMES + NOTICES
