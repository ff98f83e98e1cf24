"""Templates for the published texts, standard notices and names of common licenses.

See :mod:`chattertape.llm.licenses` for the markup syntax.
"""

from typing import NamedTuple


class Template(NamedTuple):
    """A pattern that identifies the license ``label``. Its ``kind`` is name, notice or text."""

    label: str
    kind: str
    markup: str


_VERSION = "<<optional>> <<any:0-1>> <<either:1|2|3|v1|v2|v3>> <<either:0|1|>> <<end>>"

_GNU_NOTICE = """
    is free software: you can redistribute it and/or modify it under the terms of the
    GNU {} Public License <<any:0-3>> as published by the Free Software Foundation
    <<optional>>, either version <<any:1-2>> of the License, or (at your option) any later version.
    <<end>>"""

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    <<any:0-1>> Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    <<any:0-1>> Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution. {}
    THIS SOFTWARE IS PROVIDED BY <<any:1-12>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
    PARTICULAR PURPOSE ARE DISCLAIMED."""

_BSD_ENDORSEMENT = """
    <<any:0-1>> Neither the name of <<any:1-12>> nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""

_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, <<either:sublicense|sub license>>, and/or sell copies of the Software, and to permit
    persons to whom the Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice <<optional>> (including the next
    paragraph) <<end>> shall be included in all copies or substantial portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    <<either:NONINFRINGEMENT|NON-INFRINGEMENT>>. IN NO EVENT SHALL <<any:1-12>> BE LIABLE FOR ANY
    CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
    FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """
    Permission to use, copy, modify, and <<optional>> /or <<end>> distribute this software for any
    purpose with or without fee is hereby granted, provided that the above copyright notice and this
    permission notice appear in all copies.
    THE SOFTWARE IS PROVIDED "AS IS" AND <<any:1-12>> <<either:DISCLAIMS|DISCLAIM>> ALL WARRANTIES
    WITH REGARD TO THIS SOFTWARE"""

_APACHE_NOTICE = """
    Apache License, <<optional>> Version <<end>> 2.0 <<optional>> (the "License"); you may not use
    this <<any:1-2>> except in compliance with the License. <<end>>"""

_MOZILLA_NOTICE = """
    Source Code Form is subject to the terms of the Mozilla Public License, <<either:v|version>> 2.0
    <<optional>> If a copy of the MPL was not distributed with this file, You can obtain one at
    <<end>>"""

_UNLICENSE = "free and unencumbered software released into the public domain"

_CC0_WAIVER = """
    extent possible under law, <<any:1-12>> <<either:has|have>> <<either:waived|dedicated>> all
    copyright and related <<either:or|and>> neighboring rights"""


def _build_grant_pattern(name: str) -> str:
    verbs = "<<either:licensed|licenced|released|distributed|published|available>>"
    return f"{verbs} under <<either:the terms of the|the|a|>> {name}"


def _creative_commons_template(short_name: str, long_name: str) -> Template:
    name = f"<<either:CC {short_name}|Creative Commons {long_name}>>"
    suffix = "<<either:1.0|2.0|2.5|3.0|4.0|license|licence>>"
    return Template(
        f"cc-{short_name.lower()}", "notice", _build_grant_pattern(f"{name} {suffix}")
    )


NAMES = (
    Template("gpl", "name", "GNU General Public License"),
    Template("apache", "name", "Apache License"),
    Template("cc-by", "name", "CC BY"),
    Template("mit", "name", "MIT License"),
)

TEMPLATES = (
    *NAMES,
    Template(
        "gpl", "notice", _build_grant_pattern(f"GNU General Public License {_VERSION}")
    ),
    Template(
        "gpl-2.0",
        "notice",
        _build_grant_pattern("GNU General Public License <<either:version 2|v2>>"),
    ),
    Template(
        "gpl-3.0",
        "notice",
        _build_grant_pattern("GNU General Public License <<either:version 3|v3>>"),
    ),
    Template("gpl", "text", _GNU_NOTICE.format("General")),
    Template("lgpl", "text", _GNU_NOTICE.format("<<either:Lesser|Library>> General")),
    Template("agpl", "text", _GNU_NOTICE.format("Affero General")),
    Template("apache-2.0", "notice", _build_grant_pattern(_APACHE_NOTICE)),
    Template("mpl-2.0", "notice", _MOZILLA_NOTICE),
    Template("mit", "notice", _build_grant_pattern("MIT <<either:License|Licence>>")),
    Template("mit", "text", _MIT),
    Template("isc", "text", _ISC),
    Template("bsd-2-clause", "text", _BSD_CONDITIONS.format("")),
    Template("bsd-3-clause", "text", _BSD_CONDITIONS.format(_BSD_ENDORSEMENT)),
    Template("unlicense", "notice", _UNLICENSE),
    Template("cc0", "notice", _CC0_WAIVER),
    _creative_commons_template("BY", "Attribution"),
    _creative_commons_template("BY-SA", "Attribution-ShareAlike"),
    _creative_commons_template("BY-ND", "Attribution-NoDerivatives"),
    _creative_commons_template("BY-NC", "Attribution-NonCommercial"),
    _creative_commons_template("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    _creative_commons_template("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    Template("all-rights-reserved", "notice", "All rights reserved."),
)
