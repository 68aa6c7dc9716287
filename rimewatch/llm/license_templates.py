"""License notice templates and phrases used by the license scan."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A license notice sentence. Any word in ``unless`` signals a variant and prevents a match."""

    label: str
    text: str
    unless: str = ""


# Maps exact phrases, matched as consecutive words, to license labels.
LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_GPL_EXCLUSION_WORDS = "lesser library affero"

# Standard short notices of common licenses, and the opening sentences of their grants.
TEMPLATES = (
    LicenseTemplate("mit", "Licensed under the MIT License"),
    LicenseTemplate("mit", "Released under the MIT License"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    LicenseTemplate("apache-2", "Licensed under the Apache License, Version 2.0"),
    LicenseTemplate("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate("apache-2", "www.apache.org/licenses/LICENSE-2.0"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate("bsd", "SPDX-License-Identifier: BSD Clause"),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "gpl-2", "under the GNU General Public License, version 2", _GPL_EXCLUSION_WORDS
    ),
    LicenseTemplate(
        "gpl-3", "under the GNU General Public License, version 3", _GPL_EXCLUSION_WORDS
    ),
    LicenseTemplate("lgpl", "under the GNU Lesser General Public License"),
    LicenseTemplate("agpl", "under the GNU Affero General Public License"),
    LicenseTemplate("gfdl", "under the GNU Free Documentation License"),
    LicenseTemplate("cc-by", "Licensed under CC BY", "nc nd sa"),
    LicenseTemplate(
        "cc-by",
        "under Creative Commons Attribution License",
        "noncommercial commercial noderivatives noderivs sharealike alike",
    ),
    LicenseTemplate("cc-by-sa", "Licensed under CC BY-SA", "nc"),
    LicenseTemplate(
        "cc-by-sa", "Creative Commons Attribution-ShareAlike", "noncommercial"
    ),
    LicenseTemplate("cc-by-nc", "Licensed under CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "Licensed under CC BY-ND"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)
