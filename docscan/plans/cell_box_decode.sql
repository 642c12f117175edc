-- Boxes of confident cells in detector-input pixels, truncated toward zero.
WITH cells AS (
    SELECT image_name, CAST(i AS INTEGER) AS cell, CAST(i % cols AS INTEGER) AS x, CAST(i // cols AS INTEGER) AS y,
           CAST(scores[i + 1] AS DOUBLE) AS score,
           CAST(geometry[1][i + 1] AS DOUBLE) AS top, CAST(geometry[2][i + 1] AS DOUBLE) AS "right",
           CAST(geometry[3][i + 1] AS DOUBLE) AS bottom, CAST(geometry[4][i + 1] AS DOUBLE) AS "left",
           CAST(geometry[5][i + 1] AS DOUBLE) AS angle
    FROM (SELECT *, unnest(range(rows * cols)) AS i FROM detections)
), b AS (
    SELECT image_name, cell, score, trunc(4 * x + cos(angle) * "right" + sin(angle) * bottom) AS x2,
           trunc(4 * y - sin(angle) * "right" + cos(angle) * bottom) AS y2, top, "right", bottom, "left"
    FROM cells WHERE NOT isnan(score) AND score >= 0.5
)
SELECT image_name, cell, score, CAST(trunc(x2 - ("right" + "left")) AS INTEGER) AS x1, CAST(trunc(y2 - (top + bottom)) AS INTEGER) AS y1,
       CAST(x2 AS INTEGER) AS x2, CAST(y2 AS INTEGER) AS y2
FROM b
