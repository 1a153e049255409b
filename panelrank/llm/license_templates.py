"""Default templates for license scanning: common phrases and the standard notices of widely used licenses."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Text that identifies the license ``label``. A ``phrase`` must match in full; other templates tolerate edits."""

    name: str
    label: str
    text: str
    phrase: bool = False


def phrase(text: str, label: str) -> Template:
    return Template(text, label, text, phrase=True)


BASE_PHRASES = (
    phrase("under the mit license", "mit"),
    phrase("apache license version 2", "apache-2"),
    phrase("cc by nc", "cc-by-nc"),
)

FURTHER_PHRASES = (
    phrase("gnu general public license version 2", "gpl-2"),
    phrase("gnu general public license version 3", "gpl-3"),
    phrase("mozilla public license version 2", "mpl-2"),
    phrase("creative commons attribution noncommercial", "cc-by-nc"),
    phrase("creative commons attribution sharealike", "cc-by-sa"),
    phrase("cc by sa", "cc-by-sa"),
    phrase("spdx license identifier mit", "mit"),
    phrase("spdx license identifier apache 2", "apache-2"),
    phrase("all rights reserved", "all-rights-reserved"),
)

_GPL_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

NOTICES = (
    Template(
        "MIT grant",
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.""",
    ),
    Template(
        "Apache 2.0 header",
        "apache-2",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    ),
    Template("GPL 2 notice", "gpl-2", _GPL_NOTICE.format(2)),
    Template("GPL 3 notice", "gpl-3", _GPL_NOTICE.format(3)),
    Template("BSD 2-clause conditions", "bsd-2", _BSD_CONDITIONS),
    Template(
        "BSD 3-clause conditions",
        "bsd-3",
        f"""{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written permission.""",
    ),
    Template(
        "ISC grant",
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    Template(
        "MPL 2.0 header",
        "mpl-2",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    Template(
        "Unlicense dedication",
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.""",
    ),
)

DEFAULT_TEMPLATES = BASE_PHRASES + FURTHER_PHRASES + NOTICES
