"""Text templates for license detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Reference text that identifies a license. If ``exact`` is set, it must match word for word."""

    label: str
    text: str
    exact: bool = False


# Names of common licenses.
LICENSE_NAMES = (
    Template("gpl", "GNU General Public License", exact=True),
    Template("apache", "Apache License", exact=True),
    Template("cc-by", "CC BY", exact=True),
    Template("mit", "MIT License", exact=True),
)

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
    "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
)

# Standard notices published by the license stewards, plus common one-line variants.
LICENSE_NOTICES = (
    Template("gpl", _GNU_NOTICE.format("General")),
    Template("gpl", "licensed under the GNU General Public License, version 3"),
    Template("lgpl", _GNU_NOTICE.format("Lesser General")),
    Template("lgpl", "licensed under the GNU Lesser General Public License, version 3"),
    Template("agpl", _GNU_NOTICE.format("Affero General")),
    Template("agpl", "licensed under the GNU Affero General Public License, version 3"),
    Template(
        "gfdl",
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License",
    ),
    Template("apache", "Licensed under the Apache License, Version 2.0"),
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("cc-by", "Creative Commons Attribution 4.0 International License"),
    Template(
        "cc-by-sa", "Creative Commons Attribution-ShareAlike 4.0 International License"
    ),
    Template(
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    Template(
        "cc-by-nd",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    Template("cc-by-sa", "CC BY-SA", exact=True),
    Template("cc-by-nc", "CC BY-NC", exact=True),
    Template("cc-by-nd", "CC BY-ND", exact=True),
    Template("all-rights-reserved", "All rights reserved", exact=True),
)
