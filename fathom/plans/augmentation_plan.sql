-- Seeded uniform draws of every augmentation parameter per readable image and epoch.
SELECT i.image_id, CAST(e.epoch AS INTEGER) AS epoch,
       CAST(floor(CAST(('0x' || substr(md5(concat_ws(':', 2023, e.epoch, i.image_id, 'rot_k')), 1, 15)) AS BIGINT) / 1152921504606846976.0 * 4) AS INTEGER) AS rot_k,
       CAST(('0x' || substr(md5(concat_ws(':', 2023, e.epoch, i.image_id, 'flip_ud')), 1, 15)) AS BIGINT) / 1152921504606846976.0 < 0.5 AS flip_ud, CAST(('0x' || substr(md5(concat_ws(':', 2023, e.epoch, i.image_id, 'flip_lr')), 1, 15)) AS BIGINT) / 1152921504606846976.0 < 0.5 AS flip_lr,
       0.8 + 0.2 * CAST(('0x' || substr(md5(concat_ws(':', 2023, e.epoch, i.image_id, 'crop_h')), 1, 15)) AS BIGINT) / 1152921504606846976.0 AS crop_h, 0.8 + 0.2 * CAST(('0x' || substr(md5(concat_ws(':', 2023, e.epoch, i.image_id, 'crop_w')), 1, 15)) AS BIGINT) / 1152921504606846976.0 AS crop_w,
       CAST(('0x' || substr(md5(concat_ws(':', 2023, e.epoch, i.image_id, 'crop_y')), 1, 15)) AS BIGINT) / 1152921504606846976.0 AS crop_y, CAST(('0x' || substr(md5(concat_ws(':', 2023, e.epoch, i.image_id, 'crop_x')), 1, 15)) AS BIGINT) / 1152921504606846976.0 AS crop_x,
       -0.1 + 0.2 * CAST(('0x' || substr(md5(concat_ws(':', 2023, e.epoch, i.image_id, 'shear_x')), 1, 15)) AS BIGINT) / 1152921504606846976.0 AS shear_x, -0.1 + 0.2 * CAST(('0x' || substr(md5(concat_ws(':', 2023, e.epoch, i.image_id, 'shear_y')), 1, 15)) AS BIGINT) / 1152921504606846976.0 AS shear_y,
       -0.1 + 0.2 * CAST(('0x' || substr(md5(concat_ws(':', 2023, e.epoch, i.image_id, 'brightness')), 1, 15)) AS BIGINT) / 1152921504606846976.0 AS brightness, 0.75 + 0.75 * CAST(('0x' || substr(md5(concat_ws(':', 2023, e.epoch, i.image_id, 'saturation')), 1, 15)) AS BIGINT) / 1152921504606846976.0 AS saturation,
       -0.01 + 0.02 * CAST(('0x' || substr(md5(concat_ws(':', 2023, e.epoch, i.image_id, 'hue')), 1, 15)) AS BIGINT) / 1152921504606846976.0 AS hue, 0.75 + 0.75 * CAST(('0x' || substr(md5(concat_ws(':', 2023, e.epoch, i.image_id, 'contrast')), 1, 15)) AS BIGINT) / 1152921504606846976.0 AS contrast
FROM fundus_images i, (SELECT unnest([0, 1, 2]) AS epoch) e
WHERE i.image.height > 0
