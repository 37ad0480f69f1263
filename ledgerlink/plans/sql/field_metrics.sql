SELECT field, right_field, compared, matched, ratio FROM banded
