"""Standard notice templates for well-known public licenses."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A license notice and the key phrases from it that a text must contain to match."""

    label: str
    notice: str
    key_phrases: tuple[str, ...]


# License names that count as a mention anywhere in a text.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_GNU_NOTICE = (
    "free software: you can redistribute it and/or modify it under the terms of the {} as published"
    " by the Free Software Foundation"
)
_GNU_NAMES = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
    "gfdl": "GNU Free Documentation License",
}
_CREATIVE_COMMONS = {
    "cc-by": "Attribution",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-sa": "Attribution-ShareAlike",
}
_SPDX_FAMILIES = ("agpl", "apache", "bsd", "epl", "gpl", "isc", "lgpl", "mit", "mpl")

TEMPLATES = (
    *(
        LicenseTemplate(label, _GNU_NOTICE.format(name), (name,))
        for label, name in _GNU_NAMES.items()
    ),
    *(
        LicenseTemplate(label, f"licensed under the {name}, version", (name,))
        for label, name in (_GNU_NAMES | {"apache": "Apache License"}).items()
    ),
    *(
        LicenseTemplate(label, f"Licensed under {label} 4.0", (label,))
        for label in _CREATIVE_COMMONS
    ),
    *(
        LicenseTemplate(
            label,
            f"This work is licensed under a Creative Commons {terms} 4.0 International License",
            (f"Creative Commons {terms}",),
        )
        for label, terms in _CREATIVE_COMMONS.items()
    ),
    *(
        LicenseTemplate(
            label,
            f"SPDX-License-Identifier: {label}",
            (f"SPDX-License-Identifier: {label}",),
        )
        for label in _SPDX_FAMILIES
    ),
    LicenseTemplate(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License",
        ("Apache License",),
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
        ("hereby granted", "person obtaining", "without restriction"),
    ),
    LicenseTemplate("mit", "Released under the MIT License", ("MIT License",)),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        ("binary forms", "without modification", "permitted provided"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
        ("copy modify", "without fee", "hereby granted"),
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License",),
    ),
    LicenseTemplate(
        "epl",
        "This program and the accompanying materials are made available under the terms of the"
        " Eclipse Public License",
        ("Eclipse Public License",),
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal Public Domain Dedication", ("CC0 1.0",)),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    LicenseTemplate(
        "all-rights-reserved", "All rights reserved", ("All rights reserved",)
    ),
)
