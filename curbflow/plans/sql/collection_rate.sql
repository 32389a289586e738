WITH scored AS ({scored})
SELECT avg(validated::DOUBLE) AS validated_share, least(greatest(avg(validated::DOUBLE), 0.3), 0.9) AS rate FROM scored
