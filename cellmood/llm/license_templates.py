"""Templates for common licence notices, in the markup of :mod:`cellmood.llm.token_automaton`."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence ``label``, its ``form`` (phrase, notice or full text) and the markup to match."""

    label: str
    form: str
    markup: str


PHRASE = "phrase"
NOTICE = "notice"
FULL_TEXT = "text"

_GRANT_VERB = "<<var;name=verb;choices=licensed|licenced|released|distributed|published|available>>"
_LICENSE = "<<var;name=license;choices=license|licence>>"
_CC_VERSION = "<<var;name=version;choices=1.0|2.0|2.5|3.0|4.0>>"

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of
<<var;name=work;words=1-12>> to deal in the <<var;name=work;choices=Software|Materials>> without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the <<var;name=work;choices=Software|Materials>>, and
to permit persons to whom the <<var;name=work;choices=Software is|Materials are>> furnished to do
so, subject to the following conditions: The above copyright notice and this permission notice
<<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or
substantial portions of the <<var;name=work;choices=Software|Materials>>.
"""

_APACHE = """
Licensed under the Apache License, Version 2.0 <<beginOptional>>(the "License"); you may not use
this <<var;name=work;words=1-3>> except in compliance with the License.<<endOptional>>
"""

_BSD_OPENING = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: <<var;name=bullet;words=0-1>> Redistributions of
source code must retain the <<beginOptional>>above<<endOptional>> copyright notice, this list of
conditions and the following disclaimer. <<var;name=bullet;words=0-1>> Redistributions in binary
form must reproduce the <<beginOptional>>above<<endOptional>> copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""
_BSD_ENDORSEMENT = """
<<var;name=bullet;words=0-1>> Neither the name of <<var;name=holder;words=1-15>> nor the names of
its contributors may be used to endorse or promote products derived from this software without
specific prior written permission.
"""
_BSD_WARRANTY = 'This software is provided <<var;name=holder;words=0-15>> "as is"'

_ISC = """
Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for
any purpose with or without fee is hereby granted, provided that the above copyright notice and
this permission notice appear in all copies.
"""

_MPL = """
This Source Code Form is subject to the terms of the Mozilla Public License,
<<var;name=version;choices=v.|version>> 2.0.
"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."


def _build_gnu_templates(label: str, title: str, version: str) -> list[LicenseTemplate]:
    name = f"GNU {title} Public {_LICENSE}"
    version_markup = (
        f"<<var;name=version;choices=version {version}|v{version}|v. {version}>>"
    )
    short_notice = f"""{_GRANT_VERB} under <<beginOptional>>the terms of<<endOptional>> the {name}
        <<var;name=acronym;words=0-1>> {version_markup}"""
    header = f"""you can redistribute it and/or modify it under the terms of the {name} as
        published by the Free Software Foundation, <<beginOptional>>either<<endOptional>> {version_markup}
        <<beginOptional>>of the License, or (at your option) any later version<<endOptional>>"""
    return [
        LicenseTemplate(label, NOTICE, short_notice),
        LicenseTemplate(label, NOTICE, header),
    ]


def _build_creative_commons_templates(
    code: str, *conditions: str
) -> list[LicenseTemplate]:
    conditions_markup = " ".join(
        f"<<var;name=condition;choices={choices}>>" for choices in conditions
    )
    label = f"cc-{code}"
    return [
        LicenseTemplate(label, NOTICE, f"CC {code} {_CC_VERSION}"),
        LicenseTemplate(
            label,
            NOTICE,
            f"Creative Commons Attribution {conditions_markup} {_CC_VERSION}",
        ),
    ]


_NC = "NonCommercial|Non-Commercial"
_SA = "ShareAlike|Share-Alike"
_ND = "NoDerivatives|NoDerivs|No-Derivatives"

TEMPLATES = (
    LicenseTemplate("mit", PHRASE, "under the MIT License"),
    LicenseTemplate("apache-2", PHRASE, "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", PHRASE, "CC BY-NC"),
    LicenseTemplate(
        "mit",
        NOTICE,
        f"{_GRANT_VERB} under <<beginOptional>>the terms of<<endOptional>> the MIT {_LICENSE}",
    ),
    LicenseTemplate("mit", FULL_TEXT, _MIT),
    LicenseTemplate("apache-2", NOTICE, _APACHE),
    LicenseTemplate("bsd-2-clause", FULL_TEXT, _BSD_OPENING + _BSD_WARRANTY),
    LicenseTemplate(
        "bsd-3-clause", FULL_TEXT, _BSD_OPENING + _BSD_ENDORSEMENT + _BSD_WARRANTY
    ),
    LicenseTemplate("isc", FULL_TEXT, _ISC),
    LicenseTemplate("mpl-2", NOTICE, _MPL),
    LicenseTemplate("unlicense", NOTICE, _UNLICENSE),
    *_build_gnu_templates("gpl-2", "General", "2"),
    *_build_gnu_templates("gpl-3", "General", "3"),
    *_build_gnu_templates("lgpl-2.1", "Lesser General", "2.1"),
    *_build_gnu_templates("lgpl-3", "Lesser General", "3"),
    *_build_gnu_templates("agpl-3", "Affero General", "3"),
    *_build_creative_commons_templates("by"),
    *_build_creative_commons_templates("by-sa", _SA),
    *_build_creative_commons_templates("by-nd", _ND),
    *_build_creative_commons_templates("by-nc", _NC),
    *_build_creative_commons_templates("by-nc-sa", _NC, _SA),
    *_build_creative_commons_templates("by-nc-nd", _NC, _ND),
    LicenseTemplate("cc0", NOTICE, "CC0 1.0 <<beginOptional>>Universal<<endOptional>>"),
    LicenseTemplate("all-rights-reserved", NOTICE, "All rights reserved"),
)
