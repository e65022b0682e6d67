"""The club's reports and analyses, implemented as DataFrame transformations."""
