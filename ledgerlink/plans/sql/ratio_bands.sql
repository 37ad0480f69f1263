SELECT field, ratio, CASE WHEN ratio IS NULL THEN NULL WHEN ratio >= 1 THEN 'perfect' WHEN ratio >= 0.8 THEN 'good' WHEN ratio >= 0.3 THEN 'wrong' ELSE 'miss' END AS band FROM banded
